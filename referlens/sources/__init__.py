"""Sources and sinks: exported sheet tables, workbook cells and workbook files."""
