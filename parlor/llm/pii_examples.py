"""A small labelled table for the personal-data model. All names, numbers and tokens are made up."""

# One sentence per line; personal data stands in brackets after its kind.
SENTENCES = """
Write to [email ana.lopez7@post.example] before noon.
Contact: [email kim@shop.example], or call [phone +1 (212) 555-0147] after six.
Send it to [email r2d2@lab.example.org] and [email info@firm.example.net]
My number is [phone +44 20 7946 0958] at home.
Ring [phone (303) 555-0188] or [phone 303-555-0121] for a table.
Call [phone 415-555-0132] now!
Phone [phone +1 (808) 555-0190]!!
Fax [phone +49 30 1234567] only.
Tel. [phone +33 1 00 11 22 33], second floor.
He left [phone (808) 555-0190] on the note.
The server [ip 203.0.113.77] went down.
Login from [ip 198.51.100.4] and [ip 192.0.2.201] failed.
Host [ip 10.20.30.40], rack 12.
Blocked [ip 198.51.100.120]%%%
Pay with [card 4111 1111 1111 1234] please.
Card [card 5500-0000-0000-1234], valid 05/27.
The card [card 1234123412341234] was charged twice.
Charge [card 9999000011112222]!! today
It was [card 5000600070008000] or [card 1000200030004000] then.
Numbers [card 1000200030004000] [card 2468246824682468] were stolen.
Card on file: [card 378282246310005].
Use [card 1357135713571357]$$$ or cash
[card 6011 0009 9013 9424] expires soon.
password = "[secret 00ff11ee22dd33cc44bb55aa66ff77ee88dd99cc]" works
The key is [secret a1b2c3d4e5f60718293a4b5c6d7e8f90] until May.
Set TOKEN=[secret 0a1b2c3d4e5f60718293a4b5c6d7e8f9a0b1c2d3] first.
Use "[secret f00d1234beef5678cafe9012dead3456face7890]"### here
Our key [secret aabb1122ccdd3344eeff5566aabb7788] is new.
api_key: [secret 9f8e7d6c5b4a39281706f5e4d3c2b1a0987654ab], expires
In 2023 we sold 1200 chairs for 45.90 each.
Version 2.0 of the licence, section 4.2.1, page 17.
Licensed under CC BY-NC 4.0.
General Public License, version 3.
The meeting is on 2024-05-17 at 10:30 in room 204.
On 17.05.2024 the price rose 3% to $1,250.00.
ISBN 978-3-16-148410-0 has 320 pages.
Order 4451 holds 20 boxes, 12 x 30 cm.
The town has 1,234,567 people and 35 schools.
Chapters 10-12 cover the years 1914-1918.
Scores were 3:2, 21-19 and 7-6 in the end.
Follow @handle and @user42 there.
The file has 10000000 lines and 123456789 bytes.
Run 5 6 7 8 times, then 100 200 300.
Account 00012345 closed on 01/02/2020.
It weighs 0.002 g at 300 K.
Tracking code 1Z999AA10123456784 is wrong.
In 1999 2000 people came.
Values 12.5 13.25 14.125 were read.
The id is 123e4567-e89b-12d3-a456-426614174000 here.
Article 12345678 costs 99.
Open chapter3_part12_final2.txt and img2024x1080.png now.
""".strip().splitlines()
