"""The jobs. Each public function named after a query takes
``(spark, tables_dir)`` and returns its result DataFrame."""
