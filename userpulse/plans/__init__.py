"""End-to-end jobs: read a folder of tables, run operators, write results.

Every job takes (spark, tables_dir) first, where tables_dir holds the input tables as
`<name>.parquet`. Jobs that write take an optional `warehouse` folder; when omitted a
fresh folder under the session's `spark.checkpoint.dir` is used.
"""
