"""DataFrame transformations for reports on rides, stations, places and warehouse usage."""
