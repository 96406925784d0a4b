"""Load jobs: bronze, silver and gold refreshes with an audit table."""
