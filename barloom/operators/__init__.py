"""DataFrame-to-DataFrame operators that chain with ``df.transform``.

A series is the set of rows that share ``keys``, ordered by the time column ``ts``. Raw feeds can be arbitrarily
skewed towards one instrument, so they are first reduced using partial aggregation before the shuffle
(``cleaning``, ``bars``). The ordered operators expect that reduced form, one row per series and timestamp, where the
calendar bounds the series length: 8,784 hourly bars, 366 daily quotes or 12 monthly prices a year. Trades have no
such bound; ``indicators`` can distribute a single trade series across many tasks.
"""
