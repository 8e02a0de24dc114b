"""Feature tables, reports and models for online marketplace data, on PySpark."""

from marketloom.session import build_session
from marketloom.sources.csv_folder import load_csv_dataset
from marketloom.sources.dataset import Dataset, load_parquet_dataset

__all__ = ["Dataset", "build_session", "load_csv_dataset", "load_parquet_dataset"]
