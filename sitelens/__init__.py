"""sitelens: Spark jobs for mobile-network site data.

It counts 2G, 3G and 4G antenna sites per carrier and region, lists carriers'
site coordinates, reads and writes delimited files, named tables and keyed
tables, and ingests carrier-info message streams into a keyed table that holds
the current record per carrier code.  Everything runs as DataFrame and
Structured Streaming plans; see the subpackages:

* :mod:`sitelens.functions`: column expressions (flags, coordinates, message fields);
* :mod:`sitelens.operators`: DataFrame transforms (filters, aggregates, keyed merges);
* :mod:`sitelens.sources` and :mod:`sitelens.sinks`: files, tables, keyed tables, logs;
* :mod:`sitelens.streaming`: micro-batch jobs;
* :mod:`sitelens.plans`: end-to-end batch jobs and ready-made queries over stored tables.
"""

__version__ = "0.1.0"
