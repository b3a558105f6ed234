"""decanter: PySpark jobs for retail liquor-sales feeds.

Modules: :mod:`decanter.functions` (column expressions), :mod:`decanter.sources`
(readers, parsers and writers), :mod:`decanter.operators` (DataFrame
operators), :mod:`decanter.plans` (one function per job and runnable jobs) and
:mod:`decanter.streaming` (streaming jobs).
"""
