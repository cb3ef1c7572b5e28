"""End-to-end jobs: imports, exports, CSV loads and reports."""
