"""Jobs: one function per report, taking (spark, data_dir).

``data_dir`` holds the tables as ``<name>.parquet``. Jobs that must keep their output
write it under the session's shared folder (see ``modelyard.workspace``) and return
the stored table.
"""
