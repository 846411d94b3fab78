"""DataFrame operators: validation, conformance, reports, KPIs, profiling and ad-hoc SQL."""
