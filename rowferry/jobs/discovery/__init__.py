"""Jobs that discover keys and column mappings from job files, catalogs and data profiling."""
