"""Read and write web archives (WARC, ISO 28500).

``records`` implements the file format, ``source`` the Spark data source, and ``pages`` converts web pages to records.
"""
