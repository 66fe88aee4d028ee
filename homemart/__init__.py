"""homemart: housing-market analytics on Spark.

Jobs are functions ``job(spark, data_dir, ...) -> DataFrame`` over the stored
listing, audit, crime and finance tables; see ``homemart.plans`` and
``homemart.streaming``.
"""
