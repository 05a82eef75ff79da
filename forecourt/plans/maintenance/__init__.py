"""Jobs that repair the lake and sync the dimension tables with the database."""
