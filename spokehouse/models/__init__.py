"""MLlib models of ride duration, rider type, station demand and station usage."""
