"""salesmart: a Spark-native sales and inventory warehouse.

The package turns the operational tables of a catalogue-sales company
(product lines, offices, employees, customers, products, orders, order lines
and payments) into a small dimensional warehouse, builds daily sales facts and
a stock-health snapshot, checks keys, prices and payments for consistency, and
serves dashboard reports by city, product line, product and office.

Layout:

* ``sources``   -- declared schemas, reading extracts, loading, JSON export.
* ``functions`` -- column expressions: calendar periods, money, stock bands.
* ``operators`` -- DataFrame-to-DataFrame jobs: dimensions, facts, reports,
  data-quality checks, hierarchy, estimates and the demand forecast.
* ``plans``     -- multi-step jobs: warehouse refresh, incremental refresh,
  dashboard document and the named jobs over a folder of source tables.
* ``streaming`` -- Structured Streaming versions of the daily facts.
"""

__version__ = "0.1.0"
