"""Jobs over the order header and item tables of source system PR1.

``extraction`` (scans, trims, filters, full loads, swaps), ``changes``
(delta window, upserts, change-log reports), ``retention`` (purges, dry runs,
rolling windows), ``governance`` (masking, enrichment, governed views),
``timezone`` (offsets, daylight saving, dimension, local time), ``streams``
(streaming delta and governed change feeds), ``publishing`` and ``run``.
"""
