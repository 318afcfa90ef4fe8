"""Readers: the estate's Parquet tables, landing text lines and file/JDBC inputs."""

from lakeshore.sources.tables import parse_text_time, read_table, table_path

__all__ = ["parse_text_time", "read_table", "table_path"]
