"""Query plans over the retail tables. Each public function takes
``(spark, base_dir)`` and returns a DataFrame; jobs that write tables also
take output locations."""
