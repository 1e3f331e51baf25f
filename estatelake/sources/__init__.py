"""Reading and writing: table scans, raw documents, landed pages, stores and JDBC."""
