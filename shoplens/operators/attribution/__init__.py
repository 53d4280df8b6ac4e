"""Attribution of purchases to touchpoints and marketing channels."""
