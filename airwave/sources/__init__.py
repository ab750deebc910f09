"""Sources and sinks: stored tables, workbook files, web pages, written outputs."""
