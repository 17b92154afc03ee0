"""The data model as DataFrame plans: staging, the spot dimension, the fact table and the marts."""
