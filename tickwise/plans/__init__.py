"""End-to-end jobs over a folder of tables, one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one ``<name>.parquet`` dataset per table. Jobs that write intermediate stages
write them under the session's shared checkpoint folder (see ``tickwise.session``).
"""
