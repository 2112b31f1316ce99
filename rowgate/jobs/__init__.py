"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one
``<name>.parquet`` per table (``landing_files``, ``landing_lines``,
``person_profiles``, ``ko_archive``, ``field_rules``, ``flow_configs``).
Landing jobs first lay the landed files out under the session's shared folder
(once per session and tables folder) and then read them as files, the way a
flow reads its sources. Jobs that write do so under a new folder of the
shared root per run, and return a lazy DataFrame of what they produced.
"""
