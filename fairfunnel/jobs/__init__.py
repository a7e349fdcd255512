"""Entry points. Each takes a session and a data folder and returns its main result.

A job with an ``out_dir`` argument also publishes tables or reports there, as one commit of a
:class:`~fairfunnel.sources.store.Store`. Without one it uses a temporary folder on the cluster's
shared storage, which lasts until the application ends.
"""
