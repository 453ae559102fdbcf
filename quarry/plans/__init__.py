"""Domain analyses built from the library's operators, one module per domain. Each module holds
functions over DataFrames, query functions taking (spark, folder of tables), and the reference
SQL for its queries."""
