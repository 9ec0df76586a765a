SELECT symbol, if(label IN ('', 'Nan'), NULL, label) AS allocation, line_no FROM asset_classes WHERE symbol IS NOT NULL
