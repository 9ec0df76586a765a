SELECT *, (market_value - cost_basis)::DECIMAL(18, 2) AS gain FROM build_holdings
