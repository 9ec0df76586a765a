"""Read-only queries. Each public function takes a SparkSession and the data directory and returns a DataFrame."""
