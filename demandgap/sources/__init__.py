"""Sources: the export table, the decoded workbook tables and raw workbook files."""
