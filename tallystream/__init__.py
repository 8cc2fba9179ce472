"""Per-period word counts from a message stream into a time-keyed wide-column table.

Text records arrive from broker topics (or archived files of the same schema). Each
record's value is split on single spaces, the words are counted per 2-second period,
and every period becomes one row of a wide-column table: the row key is the period's
end in epoch milliseconds followed by `` ms``, the family is ``word_counts`` and every
word is a column holding its count as four big-endian bytes.

Subpackages:

* ``functions``  column expressions (decoding, tokenizing, periods, cell encoding)
* ``sources``    record and cell-table readers, broker source options
* ``operators``  DataFrame -> DataFrame transforms built from those expressions
* ``sinks``      the Parquet cell table and the wide-column store writer
* ``streaming``  the continuous jobs (record-time, watermarked, processing-time)
* ``plans``      whole jobs over stored tables: one function per job taking
                 ``(spark, tables_dir)``

``python -m tallystream`` runs any job from the command line, maintains a cell table, or
starts the continuous job on a broker.
"""

PERIOD_MS = 2000
FAMILY = "word_counts"
TABLE = "test_counts"
