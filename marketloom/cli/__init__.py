"""Command-line interface with one subcommand per scheduled or ad hoc job."""
