"""Command-line interface with one subcommand per scheduled or manually run job."""
