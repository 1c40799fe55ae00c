"""Jobs that stage lots and build, roll back and analyze their version history."""
