"""Jobs: each reads the input tables from a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``.  Jobs whose purpose is
to store a table write it below the session's output folder
(:mod:`runout.session`) and return the stored table.
"""
