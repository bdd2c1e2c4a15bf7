"""Where rows come from and where results go: tables, CSV folders, topics."""
