"""DataFrame-to-DataFrame operators: the scenario cube, the plan-domain rule, filters and reports."""
