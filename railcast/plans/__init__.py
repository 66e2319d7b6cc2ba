"""Built-in jobs. Each is a function that takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the tables of :class:`railcast.sources.dataset.Dataset` and is treated as read-only. Jobs that
write tables, models or exports also take an ``output_dir``; see :class:`railcast.plans.workspace.Workspace`.
"""
