"""Whole jobs and reports. Each public function takes a session and the folder
holding the tables (plus its own parameters) and returns a DataFrame."""
