"""The report extract: the snapshot and the flat set of named metrics that make up a report."""
