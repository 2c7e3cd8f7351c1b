"""Web archives packaged as ZIP files (the WACZ layout), read by byte ranges without extraction.

`reader` and `writer` are the Spark jobs. `zip_directory` and `records` implement the ZIP and WARC
formats.
"""
