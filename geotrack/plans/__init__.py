"""Ready-made jobs over a table folder: one function of (spark, root) per report.

``root`` is a folder holding ``<table>.parquet`` for the tables a job reads
(locations, messages, bus_messages, rec_lines, area_requests). Report
parameters (users, windows, radii) are fixed in each function and named in
its docstring; the operators underneath take them as arguments.
"""
