"""Jobs: each function takes (spark, data_dir), reads the raw tables it needs from
``data_dir`` and returns the job's result as a DataFrame; jobs that maintain tables
write them to the store first."""
