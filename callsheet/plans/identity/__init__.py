"""Entity resolution for the people list, which has no primary key."""
