"""Default word lists, which can be overridden through job arguments."""

# Programming languages. A language's position is its index in question vectors and breaks ties in rankings.
LANGUAGES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)

# Case-sensitive keywords that identify posts about Android or iOS devices.
ANDROID_KEYWORDS = ("android", "Android", "galaxy", "Galaxy", "nexus", "Nexus")
IOS_KEYWORDS = ("ios", "iOS", "iphone", "iPhone", "ipad", "iPad")
