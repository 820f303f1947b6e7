"""An e-commerce lakehouse on Spark: medallion ETL, quality checks, sales and traffic reports."""

__version__ = "0.1.0"
