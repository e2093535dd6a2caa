"""DataFrame -> DataFrame transforms: catalog, ingest, repairs, KPIs, reports."""
