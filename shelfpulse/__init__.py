"""Spark jobs for a catalogue of learning content and its web traffic.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions for ids, dates, URLs and Extended JSON;
* ``sources``: input table readers and result writers;
* ``operators``: reusable DataFrame transformations;
* ``plans`` and ``streaming``: the jobs, each called as ``job(spark, data_dir)``.

The optional subpackage for text corpora builds on these layers, and none of them depends on it.
"""
