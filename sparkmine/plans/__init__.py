"""End-to-end jobs over a folder of named tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that produce reports or tables
write them under the session's shared output folder (see ``sparkmine.config``)
and return what they wrote, read back.
"""
