"""DataFrame operators of the replication jobs.

``extract`` (column trim, filters, parent semi-join, row cap), ``cdc`` (read
window, newest version per key, keyed upsert), ``retention`` (purges and
rolling windows), ``masking`` (policies and governed views), ``timezones``
(offsets, daylight saving, dimension, local time), ``reports`` (coverage,
sensitive tables, run status) and ``lookups`` (size-checked broadcast).
"""
