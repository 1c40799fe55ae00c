"""Jobs that populate and extend the calendar dimension."""
