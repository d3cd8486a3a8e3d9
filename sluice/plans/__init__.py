"""Jobs over the input tables: each function takes ``(spark, folder)``, reads
the tables it needs from the folder and returns its result as a DataFrame."""
