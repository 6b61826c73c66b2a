"""File I/O for the landing folder, the store and JSON reports."""
