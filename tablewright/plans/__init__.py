"""Named jobs, one subpackage per domain. Each job has a pure DataFrame form and a
``*_job(spark, folder)`` form that reads its inputs from a folder of Parquet tables."""
