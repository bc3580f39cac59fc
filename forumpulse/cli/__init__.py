"""Command-line interface: ``arguments`` defines the parser and ``commands`` implements the subcommands."""
