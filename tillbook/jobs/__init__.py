"""Jobs that persist their results and can be restarted after an interruption."""
