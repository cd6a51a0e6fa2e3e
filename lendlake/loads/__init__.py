"""Jobs that write to the warehouse.

Each job has an entry point ``job(spark, source, location=None)``. It reads its feed from the extract directory
``source``, updates the warehouse at ``location`` in a single release, and returns the stored rows. Without a location
it is a dry run: it starts from the tables in ``source`` and writes only to a scratch directory.

The underlying steps take a :class:`~lendlake.loads.load.LoadContext`, so that several can share a release.
"""
