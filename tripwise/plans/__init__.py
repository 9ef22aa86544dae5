"""End-to-end jobs (``jobs``) and the named reports built from them (``catalog``)."""
