"""Loading, reading and validation of the order warehouse's twelve tables and two views."""
