"""Tables that back the nutrition dashboard's sheets and filters."""
