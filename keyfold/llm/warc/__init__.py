"""WARC web archives: ``records`` implements the file format, ``source`` the Spark data source, and
``archive`` stores pages, writing duplicate payloads as revisit records."""
