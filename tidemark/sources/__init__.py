"""Table scans, the landing-file parser and table writers."""

from tidemark.sources.landing import parse_landing_lines, select_landing_files
from tidemark.sources.scans import SchemaMismatch, scan_table
from tidemark.sources.tables import Tables

__all__ = ["SchemaMismatch", "Tables", "parse_landing_lines", "scan_table", "select_landing_files"]
