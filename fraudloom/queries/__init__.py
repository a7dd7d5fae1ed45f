"""Every job and report as one function of a session and a data folder.

A data folder holds the tables of ``schemas.INPUT_TABLES``, each as ``<name>.parquet``. The functions here only wire
inputs to operators, plans and streams. Those that store tables take an ``output_dir``; without one they write to
scratch space that lasts as long as the application.
"""
