"""Reference spreadsheets of workers and their phone numbers."""
