"""clinicflow: batch analytics for a virtual clinic's raw exports, on Spark.

Raw patient, appointment and lab-result exports are loaded as text (bronze),
cleaned into typed, deduplicated tables (silver), summarised into a patient
dimension and monthly figures (gold), checked for data quality, and queried
by business reports. Everything is expressed with DataFrame operations so
Spark plans, partitions and scales it.
"""
