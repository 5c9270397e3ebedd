"""fxloom: exchange-rate history pipelines on Spark DataFrames."""
