"""Readers and writers: the project tables, saved page files and CSV exports."""

from coverlens.sources.csv_io import read_csv_table, write_csv_table
from coverlens.sources.pages import pages_from_files, scan_pages
from coverlens.sources.tables import Tables

__all__ = ["Tables", "pages_from_files", "read_csv_table", "scan_pages", "write_csv_table"]
